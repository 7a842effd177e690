with labelled as (
    select
        title,
        coalesce(nullif(upper(trim(rated, ' ')), ''), 'UNKNOWN') as rating,
        [trim(piece, ' ') for piece in split(lower(genres), ',') if trim(piece, ' ') <> '']
            as pieces
    from (select distinct title, rated, genres from {{box_office_mart}} where title is not null)
),
memberships as (
    select title, genre, rating
    from (select *, unnest(if(len(pieces) > 0, pieces, ['unknown'])) as genre from labelled)
    group by grouping sets ((title, genre, rating), (title, genre), (title, rating))
),
titles as {{title_revenue}}
select genre, rating as rated, count(*) as titles, sum(revenue)::bigint as total_revenue
from memberships join titles using (title)
group by all
union all
select null, null, count(*), coalesce(sum(revenue), 0)::bigint from titles
