-- What each monthly folder holds after compaction, but for its number of files.
select
    release_year,
    date_trunc('month', scraped_date)::date as scrape_month,
    count(*) as row_count,
    count(distinct scraped_date) as day_count,
    count(distinct release_group) as title_count
from chart_snapshots
group by all
