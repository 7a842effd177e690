with checked as (
    select
        *,
        unnest(['negative', 'made_over_attempted', 'points_sum', 'rebounds_sum', 'not_in_index'])
            as rule_name,
        unnest([
            list_min([
                mins, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, tov, stl, blk, pf, pts
            ]) < 0,
            fgm > fga or fg3m > fg3a or ftm > fta,
            pts <> 2 * fgm::bigint + coalesce(fg3m, 0) + ftm,
            reb <> oreb::bigint + dreb,
            not exists (
                from player_index i
                where i.person_id = l.player_id and i.season_year = l.season_year
            )
        ]) as is_broken
    from player_game_logs l
)
select distinct game_id, player_id, fetched_at, rule_name, season_year from checked where is_broken
