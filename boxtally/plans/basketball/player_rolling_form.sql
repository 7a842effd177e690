select
    game_id, player_id, season_year,
    (row_number() over season)::int as game_no,
    avg(pts) over (season rows between 5 preceding and 1 preceding) as avg_pts_last5,
    avg(mins) over (season rows between 5 preceding and 1 preceding) as avg_mins_last5,
    coalesce(sum(pts) over earlier, 0)::bigint as pts_before,
    coalesce(len([day for day in list(game_date) over earlier if game_date - day <= 7]), 0)
        as games_last7d
from {{player_lines}}
window
    season as (partition by player_id, season_year order by game_date, game_id),
    earlier as (
        partition by player_id, season_year order by game_date, game_id
        rows between unbounded preceding and 1 preceding
    )
