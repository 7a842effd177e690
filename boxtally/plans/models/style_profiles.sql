-- Each player season with enough games, and its standardised rates per minute.
with rates as (
    select
        player_id, season_year,
        count(*) as games,
        sum(pts) / sum(mins) as pts_rate,
        sum(reb) / sum(mins) as reb_rate,
        sum(ast) / sum(mins) as ast_rate,
        sum(blk) / sum(mins) as blk_rate,
        sum(fg3a) / sum(mins) as fg3a_rate
    from {{player_lines}}
    where season_type = 'Regular Season' and isfinite(mins) and mins > 0
        and list_count([pts, reb, ast, blk, fg3a]) = 5
    group by all
    having games >= 5
)
select
    player_id, season_year, games,
    coalesce(
        (columns('_rate') - avg(columns('_rate')) over ())
            / nullif(stddev_pop(columns('_rate')) over (), 0),
        0
    )
from rates
