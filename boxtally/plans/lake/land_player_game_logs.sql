select p.season, p.season_type, t.* exclude (season_type)
from player_game_logs t
join {{lake_partitions}} p
    on p.dataset = 'playergamelogs' and p.season_year = t.season_year
    and p.source_type = t.season_type
qualify fetched_at = max(fetched_at) over (partition by partition_key)
