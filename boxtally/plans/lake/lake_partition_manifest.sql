with delivered as (
    select partition_key, fetched_at, max(fetched_at) over (partition by partition_key) as newest
    from {{lake_records}}
)
select
    partition_key, dataset, season, season_year as season_label, season_type,
    count(distinct fetched_at) as fetches,
    max(fetched_at) as last_fetched_at,
    count(*) filter (fetched_at = newest) as row_count
from {{lake_partitions}} left join delivered using (partition_key)
group by all
