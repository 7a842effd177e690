select distinct
    game_id, fetched_at, h.team_id as home_team_id, a.team_id as away_team_id,
    h.game_date, h.pts as home_pts, a.pts as away_pts
from team_game_logs h join team_game_logs a using (game_id, fetched_at)
where h.matchup like '% vs. %' and a.matchup like '% @ %' and a.matchup not like '% vs. %'
