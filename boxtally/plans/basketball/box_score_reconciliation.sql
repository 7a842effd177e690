with players as (
    select
        game_id, team_id, count(*) as n,
        sum(pts)::bigint as pts, sum(reb)::bigint as reb, sum(ast)::bigint as ast
    from {{player_lines}}
    group by all
)
select
    game_id, team_id,
    case
        when t.fetched_at is null then 'no_team_row'
        when p.n is null then 'no_player_rows'
        when [t.pts, t.reb, t.ast] is distinct from [p.pts, p.reb, p.ast] then 'mismatch'
    end as issue,
    coalesce(p.n, 0) as player_rows,
    t.pts as team_pts, p.pts as player_pts,
    t.reb as team_reb, p.reb as player_reb,
    t.ast as team_ast, p.ast as player_ast
from {{team_lines}} t full join players p using (game_id, team_id)
where issue is not null
