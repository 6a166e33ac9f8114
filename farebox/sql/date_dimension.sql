-- Calendar rows of every UTC pickup or dropoff date.
with t as (select cast(tpep_pickup_datetime as timestamp) as pickup_ts,
       cast(tpep_dropoff_datetime as timestamp) as dropoff_ts,
       lpad(cast(pickup_zip as varchar), 5, '0') as pickup_zipcode,
       lpad(cast(dropoff_zip as varchar), 5, '0') as dropoff_zipcode,
       cast(cast(fare_amount as varchar) as decimal(12,2)) as fare_amount,
       greatest(coalesce(cast(tpep_pickup_datetime as timestamp), timestamp '1900-01-01 00:00:00'),
                coalesce(cast(tpep_dropoff_datetime as timestamp), timestamp '1900-01-01 00:00:00')) as event_ts,
       cast(ingested_at as timestamp) as ingested_at,
       fare_amount is null as raw_fare_missing
from taxi_trips),
d as (select cast(pickup_ts as date) as day from t where pickup_ts is not null
      union
      select cast(dropoff_ts as date) from t where dropoff_ts is not null)
select cast(strftime(day, '%Y%m%d') as int) as date_key,
       day as full_date,
       cast(year(day) as int) as year_num,
       cast(quarter(day) as int) as quarter_num,
       cast(month(day) as int) as month_num,
       cast(day(day) as int) as day_of_month,
       cast(dayofweek(day) + 1 as int) as day_of_week,
       strftime(day, '%a') as day_name,
       cast(week(day) as int) as week_of_year
from d
