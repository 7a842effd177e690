-- The newest line per game and team.
from team_game_logs
qualify row_number() over (partition by game_id, team_id order by fetched_at desc) = 1
