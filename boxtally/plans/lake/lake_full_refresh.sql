select
    partition_key, dataset, season, season_type,
    count(*) as rows_loaded,
    (sum(count(*)) over (partition by dataset))::bigint as dataset_rows
from (from {{lake_records}} qualify fetched_at = max(fetched_at) over (partition by partition_key))
group by partition_key, dataset, season, season_type
