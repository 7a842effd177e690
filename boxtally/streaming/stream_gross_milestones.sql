select
    release_year, title, milestone,
    min(scraped_date) as reached_on,
    arg_min(gross, scraped_date) as gross
from (select *, unnest([1e6, 1e7, 1e8, 1e9]::bigint[]) as milestone from {{daily_gross}})
where gross >= milestone
group by all
