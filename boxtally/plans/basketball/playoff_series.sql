with lines as (
    from {{team_lines}}
    where season_type = 'Playoffs'
    qualify count(*) over (partition by game_id, league_id, season_year, game_date) = 2
)
select
    league_id, season_year, a.team_id as team_a, b.team_id as team_b,
    count(*) as games,
    count(*) filter (a.pts > b.pts) as wins_a,
    count(*) filter (b.pts > a.pts) as wins_b,
    min(game_date) as first_date,
    max(game_date) as last_date,
    case when wins_a > wins_b then team_a when wins_b > wins_a then team_b end as winner_team_id,
    first_date = max(first_date) over (partition by league_id, season_year) as is_final
from lines a join lines b using (game_id, league_id, season_year, game_date)
where a.team_id < b.team_id and a.pts is not null and b.pts is not null
group by league_id, season_year, team_a, team_b
