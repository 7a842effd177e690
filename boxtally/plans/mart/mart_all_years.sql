select
    draft_year,
    title,
    coalesce(amounts[1], if(is_scraped, 0, null)) as revenue,
    coalesce(amounts[2], if(is_scraped, 0, null)) as domestic_rev,
    coalesce(amounts[3], if(is_scraped, 0, null)) as foreign_rev,
    * exclude (draft_year, title, amounts, is_scraped)
from {{mart_with_sources}}
where draft_year is not null
