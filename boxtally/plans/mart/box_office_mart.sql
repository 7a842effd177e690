-- Hand-entered rows count even if the chart lacks the year, so their copy without a year is used.
select
    title,
    coalesce(try_cast(amounts[1] as int), if(is_scraped, 0, null)) as revenue,
    coalesce(try_cast(amounts[2] as int), if(is_scraped, 0, null)) as domestic_rev,
    coalesce(try_cast(amounts[3] as int), if(is_scraped, 0, null)) as foreign_rev,
    * exclude (draft_year, title, amounts, is_scraped)
from {{mart_with_sources}}
where if(is_scraped, draft_year = 2025, draft_year is null)
