-- Each mart title's latest date, its revenue then, and whether anybody drafted it.
select title, loaded_date, max(coalesce(revenue, 0)) as revenue, count(round_drafted) > 0 as drafted
from (
    from {{box_office_mart}}
    where title is not null
    qualify rank() over (partition by title order by loaded_date desc nulls last) = 1
)
group by all
