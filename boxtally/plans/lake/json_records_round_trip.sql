select * from player_index
