-- Every response with its records as a list, which is null unless the response is good.
select
    *, if([1 for item in items if json_type(item) <> 'OBJECT'] = [], items, null) as records
from (
    select *, if(json_type(parsed) = 'ARRAY', json_extract(parsed, '$[*]'), null) as items
    from (
        select *, if(http_status = 200, try_cast(body as json), null) as parsed
        from stats_responses
    )
)
