select
    request_id, endpoint, season_year, season_type,
    count(*) as responses,
    max(attempt) as last_attempt,
    last(
        case
            when http_status is null then 'timeout'
            when http_status <> 200 then 'error_status'
            when coalesce(body, '') = '' then 'no_body'
            else 'not_json_records'
        end
        order by attempt, response_id
    ) as last_fault,
    max(received_at) as last_received_at
from {{judged_responses}}
group by all
having count(records) = 0
