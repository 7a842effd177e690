with scrapes as (select release_year, scraped_date, count(*) as n from chart_snapshots group by all)
select
    a.release_year,
    a.scraped_date + 1 as gap_start,
    b.scraped_date - 1 as gap_end,
    (b.scraped_date - a.scraped_date - 1)::int as missing_days,
    a.n as rows_before,
    b.n as rows_after
from scrapes a
asof join scrapes b on a.release_year = b.release_year and a.scraped_date < b.scraped_date
where missing_days > 0
