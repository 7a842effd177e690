-- The gross forecast but for its learned column.
select * exclude (is_training) from {{title_weeks}} where not is_training
