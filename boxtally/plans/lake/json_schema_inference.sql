with records as (select endpoint, unnest(records) as record from {{judged_responses}}),
fields as (
    select endpoint, unnest(json_keys(record)) as field_name, unnest(record -> '$.*') as field
    from records
),
kinds as (
    select endpoint, field_name, field ->> '$' as text, case
        when json_type(field) in ('UBIGINT', 'BIGINT') and try_cast(field as bigint) is not null
            then 'bigint'
        when json_type(field) in ('UBIGINT', 'DOUBLE') then 'double'
        when json_type(field) <> 'VARCHAR' then nullif(lower(json_type(field)), 'null')
        when len(text) = 10 and try_strptime(text, '%Y-%m-%d') is not null then 'date'
        when len(text) = 19 and try_strptime(text, '%Y-%m-%dT%H:%M:%S') is not null then 'timestamp'
        when text is not null then 'string'
    end as kind
    from fields
)
select
    endpoint, field_name,
    case
        when count(kind) = 0 then 'unknown'
        when count(distinct kind) = 1 then min(kind)
        when bool_and(kind in ('bigint', 'double')) then 'double'
        when bool_and(kind in ('date', 'timestamp')) then 'timestamp'
        else 'string'
    end as inferred_type,
    count(kind) as value_count,
    count(*) - count(kind) as null_count,
    (select count(*) from records r where r.endpoint = k.endpoint) - count(*) as absent_count
from kinds k
group by endpoint, field_name
