select
    release_group, worldwide, domestic, foreign_gross, release_year, scraped_date,
    'release_year=' || release_year || '/scraped_date=' || scraped_date as folder,
    release_year::varchar as year_part,
    scraped_date::timestamp as loaded_date
from chart_snapshots
