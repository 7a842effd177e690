with lines as (
    select distinct
        season_year, season_type, fetched_at, game_id, player_id, [pts, reb, ast] as compared,
        dense_rank() over (partition by season_year, season_type order by fetched_at) as fetch_no
    from player_game_logs
),
fetches as (
    select distinct season_year, season_type, fetch_no, fetched_at from lines where fetch_no > 1
)
select
    season_year, season_type, fetches.fetched_at, game_id, player_id,
    case
        when a.compared is null then 'added' when b.compared is null then 'removed' else 'changed'
    end as change_type,
    a.compared[1] as old_pts, b.compared[1] as new_pts,
    a.compared[2] as old_reb, b.compared[2] as new_reb,
    a.compared[3] as old_ast, b.compared[3] as new_ast
from (select * replace (fetch_no + 1 as fetch_no) from lines) a
full join lines b using (season_year, season_type, fetch_no, game_id, player_id)
join fetches using (season_year, season_type, fetch_no)
where a.compared is distinct from b.compared
