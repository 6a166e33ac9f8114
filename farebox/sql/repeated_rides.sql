-- Ride keys (SHA-256 of the business columns) carried by two or more rows with a fare.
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
k as (select sha256(concat_ws('||', coalesce(cast(pickup_ts as varchar), ''), coalesce(cast(dropoff_ts as varchar), ''),
                               coalesce(pickup_zipcode, ''), coalesce(dropoff_zipcode, ''),
                               coalesce(cast(fare_amount as varchar), ''))) as ride_key,
             ingested_at
      from t where not raw_fare_missing)
select ride_key, count(*) as source_rows, min(ingested_at) as first_ingested_at, max(ingested_at) as last_ingested_at
from k group by ride_key having count(*) > 1
