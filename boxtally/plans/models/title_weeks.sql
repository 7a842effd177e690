-- Each title that is still listed in its fourth week, with its gross after one week and after four.
select
    release_year, title,
    arg_max(gross, age) filter (age <= 6) as early_gross,
    arg_max(gross, age) filter (age between 21 and 27) as actual_gross,
    min(scraped_date) < '2025-03-01' as is_training
from (
    select *, scraped_date - min(scraped_date) over (partition by release_year, title) as age
    from {{daily_gross}}
    where gross > 0
)
group by all
having actual_gross is not null
