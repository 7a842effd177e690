-- The one mart row that counts per drafter and title, with its score.
select
    name, title, loaded_date,
    coalesce(revenue, 0) as counted_revenue,
    counted_revenue * multiplier::double as score
from {{box_office_mart}}
where name <> '' and isfinite(multiplier)
qualify row_number() over (
    partition by name, title
    order by loaded_date desc nulls last, revenue desc nulls last, multiplier desc
) = 1
