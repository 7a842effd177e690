with lines as (
    select
        *,
        nullif(release_group, '') as title,
        if(worldwide = '-', 0, worldwide_amount)::hugeint
            - if(domestic = '-', 0, domestic_amount)
            - if(foreign_gross = '-', 0, foreign_amount) as unexplained
    from {{snapshot_amounts}}
)
select
    release_year, scraped_date,
    count(*) as row_count,
    count(*) - count(title) as missing_titles,
    count(title) - count(distinct title) as repeated_titles,
    count(*) filter (unexplained is null) as unreadable_rows,
    count(*) filter (unexplained <> 0) as sum_mismatches,
    count(*) filter (landed_at::date > scraped_date) as late_rows
from lines
group by all
