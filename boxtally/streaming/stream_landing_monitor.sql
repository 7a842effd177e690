select
    landed_at::date - days_back::int as window_start,
    release_year,
    count(*) as row_count,
    count(*) filter (landed_at::date > scraped_date) as late_rows,
    max(landed_at::date - scraped_date)::int as max_delay_days
from (select *, unnest(range(7)) as days_back from chart_snapshots)
group by all
