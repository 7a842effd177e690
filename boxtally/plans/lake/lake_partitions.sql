-- Every partition of a full refresh, with the label and season type that its records carry.
select
    dataset || '/season=' || season || coalesce('/season_type=' || season_type, '')
        as partition_key,
    dataset,
    season::int as season,
    printf('%d-%02d', season, (season + 1) % 100) as season_year,
    season_type,
    source_type
from (
    select *, unnest(range(1946, 2025)) as season
    from (
        values
            ('teamgamelogs', 'regular_season', 'Regular Season'),
            ('teamgamelogs', 'playoffs', 'Playoffs'),
            ('playergamelogs', 'regular_season', 'Regular Season'),
            ('playergamelogs', 'playoffs', 'Playoffs'),
            ('playerindex', null, '')
    ) kinds (dataset, season_type, source_type)
)
