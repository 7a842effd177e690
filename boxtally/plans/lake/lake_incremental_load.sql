select
    dataset, season, season_type,
    count(*) as row_count,
    fetched_at,
    fetched_at >= '2025-04-01' as reloaded
from (
    from {{lake_records}}
    where fetched_at < '2025-04-01' or season = 2024
    qualify fetched_at = max(fetched_at) over (partition by partition_key)
)
group by all
