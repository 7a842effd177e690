select
    game_id, player_id, player_name, team_id, season_year, season_type, game_date,
    mins, pts, reb, ast, fetched_at, first_fetched_at, fetch_count
from {{player_lines}}
join (
    select
        game_id, player_id,
        min(fetched_at) as first_fetched_at,
        count(distinct fetched_at) as fetch_count
    from player_game_logs
    group by all
) using (game_id, player_id)
