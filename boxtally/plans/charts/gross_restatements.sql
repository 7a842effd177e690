with days as {{daily_gross}},
falls as (
    select *, lag(scraped_date) over run as previous_date, lag(gross) over run as previous_gross
    from days
    window run as (partition by release_year, title order by scraped_date)
    qualify gross < previous_gross
)
select *, (
    select min(d.scraped_date) from days d
    where d.release_year = f.release_year and d.title = f.title
        and d.scraped_date > f.scraped_date and d.gross >= f.previous_gross
) as recovered_on
from falls f
