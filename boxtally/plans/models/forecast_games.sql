-- The winner forecast but for its learned column.
with lines as (
    from {{team_lines}}
    where season_type = 'Regular Season'
    qualify count(*) over (partition by game_id) = 2
)
select game_id, h.team_id as home_team_id, a.team_id as away_team_id, h.pts > a.pts as home_won
from lines h join lines a using (game_id, season_year, game_date)
where h.matchup like '% vs. %' and a.matchup like '% @ %' and a.matchup not like '% vs. %'
    and h.pts <> a.pts and season_year = '2024-25'
