select p.season, t.*
from player_index t
join {{lake_partitions}} p on p.dataset = 'playerindex' and p.season_year = t.season_year
qualify fetched_at = max(fetched_at) over (partition by partition_key)
