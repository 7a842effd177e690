with numbered as (
    select
        *,
        row_number() over (partition by player_id order by game_date, game_id) as game_no,
        game_no - row_number() over (partition by player_id, team_id order by game_date, game_id)
            as island
    from {{player_lines}}
)
select
    player_id,
    (row_number() over career)::int as stint_no,
    team_id,
    min(game_date) as first_date,
    max(game_date) as last_date,
    count(*) as games,
    lead(team_id) over career as next_team_id
from numbered
group by player_id, team_id, island
window career as (partition by player_id order by min(game_no))
