with lines as (from {{team_lines}} qualify count(*) over (partition by game_id) = 2)
select
    game_id, h.league_id, h.season_year, h.season_type, h.game_date,
    h.team_id as home_team_id, a.team_id as away_team_id, h.pts as home_pts, a.pts as away_pts,
    case when h.pts > a.pts then h.team_id when a.pts > h.pts then a.team_id end as winner_team_id
from lines h join lines a using (game_id)
where h.matchup like '% vs. %' and a.matchup like '% @ %' and a.matchup not like '% vs. %'
    and h.pts is not null and a.pts is not null
