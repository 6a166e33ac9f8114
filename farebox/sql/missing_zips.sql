-- Ride ZIPs without a reference row, or whose reference city is null or
-- UNKNOWN after upper-casing (not trimmed).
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
u as (select pickup_zipcode as zipcode from t where pickup_zipcode is not null
      union
      select dropoff_zipcode from t where dropoff_zipcode is not null)
select distinct u.zipcode
from u left join zip_city_reference r on r.zipcode = u.zipcode
where r.zipcode is null or upper(coalesce(r.city_name, 'UNKNOWN')) = 'UNKNOWN'
order by u.zipcode
