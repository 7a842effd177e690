select
    player_id, season_year, season_type,
    count(*) as games,
    count(distinct team_id) as teams,
    sum(mins) as total_mins,
    sum(pts)::bigint as total_pts,
    sum(reb)::bigint as total_reb,
    sum(ast)::bigint as total_ast,
    avg(pts) as pts_per_game,
    case
        when sum(fga) filter (fgm is not null) > 0
        then sum(fgm) filter (fga is not null) / sum(fga) filter (fgm is not null)
    end as fg_pct,
    count(*) filter (len([n for n in [pts, reb, ast, stl, blk] if n >= 10]) >= 2) as double_doubles
from {{player_lines}}
group by 1, 2, 3
