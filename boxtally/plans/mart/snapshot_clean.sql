select
    release_group as title,
    coalesce(try_cast(worldwide_amount as int), 0) as revenue,
    coalesce(try_cast(domestic_amount as int), 0) as domestic_rev,
    coalesce(try_cast(foreign_amount as int), 0) as foreign_rev,
    scraped_date::timestamp as loaded_date,
    release_year::varchar as year_part
from {{snapshot_amounts}}
