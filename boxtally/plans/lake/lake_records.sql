-- The partition and fetch of every record that belongs in the lake.
with records (dataset, season_year, source_type, fetched_at) as (
    select 'teamgamelogs', season_year, season_type, fetched_at from team_game_logs
    union all select 'playergamelogs', season_year, season_type, fetched_at from player_game_logs
    union all select 'playerindex', season_year, '', fetched_at from player_index
)
select p.*, fetched_at
from records join {{lake_partitions}} p using (dataset, season_year, source_type)
