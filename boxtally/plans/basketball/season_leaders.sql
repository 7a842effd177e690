with statistics as (
    select
        league_id, season_year, player_id,
        unnest(['pts', 'reb', 'ast', 'stl', 'blk']) as stat,
        unnest([pts, reb, ast, stl, blk]) as n
    from {{player_lines}}
    where season_type = 'Regular Season'
)
select
    league_id, season_year, stat, player_id,
    (rank() over (partition by league_id, season_year, stat order by sum(n) / count(n) desc))::int
        as place,
    count(n) as games,
    sum(n)::bigint as total,
    total / games as per_game
from statistics
group by league_id, season_year, stat, player_id
having count(n) >= 5
qualify place <= 5
