with requests as (
    select
        endpoint, season_year,
        count(*) as responses,
        count(*) filter (records is null) as bad,
        count(*) filter (records is null and http_status = 200) as undecodable,
        first(records is null order by attempt, response_id) as began_badly,
        last(len(records) order by attempt, response_id) filter (records is not null) as size
    from {{judged_responses}}
    group by endpoint, season_year, request_id
)
select
    endpoint, season_year,
    count(*) as requests,
    sum(responses)::bigint as responses,
    sum(bad)::bigint as bad_responses,
    sum(undecodable)::bigint as undecodable_responses,
    count(*) filter (size is null) as failed_requests,
    count(size) filter (began_badly) as recovered_requests,
    count(*) filter (size = 0) as empty_requests,
    coalesce(sum(size), 0)::bigint as records
from requests
group by all
