with lines as (
    select *, fga::bigint + 0.44 * fta::bigint - oreb + tov as possessions
    from {{team_lines}}
    where season_type = 'Regular Season'
    qualify count(*) over (partition by game_id) = 2
),
games as (
    select a.*, b.pts as allowed, (a.possessions + b.possessions) * 0.5 as pace
    from lines a join lines b on a.game_id = b.game_id and a.team_id <> b.team_id
    where pace is not null and a.pts is not null and b.pts is not null
)
select
    league_id, season_year, team_id,
    count(*) as games,
    sum(pts)::bigint as pts_for,
    sum(allowed)::bigint as pts_against,
    avg(g.pace) as pace,
    if(sum(g.pace) > 0, 100 * pts_for / sum(g.pace), null) as offensive_rating,
    if(sum(g.pace) > 0, 100 * pts_against / sum(g.pace), null) as defensive_rating
from games g
group by league_id, season_year, team_id
