select
    player_id, season_year,
    count(*) as games,
    sum(pts)::bigint as total_pts,
    sum(reb)::bigint as total_reb,
    sum(ast)::bigint as total_ast
from {{player_lines}}
where season_type = 'Regular Season'
group by all
