select
    title,
    try_cast(amounts[1] as int) as revenue,
    try_cast(amounts[2] as int) as domestic_rev,
    try_cast(amounts[3] as int) as foreign_rev,
    first_seen_date
from {{manual_amounts}}
