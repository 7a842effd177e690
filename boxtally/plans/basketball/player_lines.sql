-- The newest line per game and player.
from player_game_logs
qualify row_number() over (partition by game_id, player_id order by fetched_at desc) = 1
