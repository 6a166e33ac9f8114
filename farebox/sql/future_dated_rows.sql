-- Normalised rows whose event time lies after their landing time.
with t as (select cast(tpep_pickup_datetime as timestamp) as pickup_ts,
       cast(tpep_dropoff_datetime as timestamp) as dropoff_ts,
       lpad(cast(pickup_zip as varchar), 5, '0') as pickup_zipcode,
       lpad(cast(dropoff_zip as varchar), 5, '0') as dropoff_zipcode,
       cast(cast(fare_amount as varchar) as decimal(12,2)) as fare_amount,
       greatest(coalesce(cast(tpep_pickup_datetime as timestamp), timestamp '1900-01-01 00:00:00'),
                coalesce(cast(tpep_dropoff_datetime as timestamp), timestamp '1900-01-01 00:00:00')) as event_ts,
       cast(ingested_at as timestamp) as ingested_at,
       fare_amount is null as raw_fare_missing
from taxi_trips)
select pickup_ts, dropoff_ts, pickup_zipcode, dropoff_zipcode, fare_amount, event_ts, ingested_at
from t where event_ts > ingested_at
