select
    release_year, release_group as title, source_column,
    count(*) as rows_zeroed,
    min(scraped_date) as first_date,
    max(amount) as max_amount
from (
    select
        *,
        unnest(['worldwide', 'domestic', 'foreign_gross']) as source_column,
        unnest(amounts) as amount
    from {{snapshot_amounts}}
)
where amount not between -2147483648 and 2147483647
group by all
