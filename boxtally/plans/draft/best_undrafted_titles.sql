select (row_number() over (order by revenue desc, title))::int as place, title, revenue, loaded_date
from {{title_revenue}}
where title <> '' and not drafted
qualify place <= 25
