select
    season, season_type, fetched_at,
    count(*) as row_count,
    count(distinct player_id) as players,
    sum(pts)::bigint as total_pts
from {{land_player_game_logs}}
group by all
