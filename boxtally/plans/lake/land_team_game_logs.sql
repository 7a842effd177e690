select
    p.season, p.season_type, game_id, team_id, league_id,
    t.* exclude (season_type, game_id, team_id, league_id)
from team_game_logs t
join {{lake_partitions}} p
    on p.dataset = 'teamgamelogs' and p.season_year = t.season_year
    and p.source_type = t.season_type
qualify fetched_at = max(fetched_at) over (partition by partition_key)
