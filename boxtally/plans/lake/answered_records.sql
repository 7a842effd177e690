-- The records of each request's last good answer. `field` maps a name to each strict reading of its
-- value, null where the value is of another kind.
with answers as (
    select dataset, request_id, p.season, p.season_type, records
    from {{judged_responses}} r
    join {{lake_partitions}} p
        on p.dataset = r.endpoint and p.season_year = r.season_year
        and p.source_type = if(r.endpoint = 'playerindex', '', r.season_type)
    where records is not null
    qualify row_number() over (
        partition by dataset, request_id order by attempt desc, response_id desc
    ) = 1
)
select
    * exclude (records),
    map(json_keys(record), [
        {
            'number': if(
                json_type(sent) in ('UBIGINT', 'BIGINT', 'DOUBLE'), try_cast(sent as double), null
            ),
            'whole': if(
                json_type(sent) in ('UBIGINT', 'BIGINT', 'DOUBLE')
                    and try_cast(sent as double) % 1 = 0,
                try_cast(sent as bigint),
                null
            ),
            'text': if(json_type(sent) = 'VARCHAR', sent ->> '$', null),
            'date': if(len(sent ->> '$') = 10, try_strptime(sent ->> '$', '%Y-%m-%d')::date, null),
            'day': if(
                len(sent ->> '$') = 19, try_strptime(sent ->> '$', '%Y-%m-%dT%H:%M:%S')::date, null
            )
        }
        for sent in json_extract(record, '$.*')
    ]) as field
from (
    select *, unnest(records) as record, generate_subscripts(records, 1)::int as record_no
    from answers
)
