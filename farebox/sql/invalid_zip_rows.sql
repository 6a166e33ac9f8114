-- Rows whose pickup or dropoff ZIP is non-null and not within 1..99999.
select pickup_zip, dropoff_zip, cast(ingested_at as timestamp) as ingested_at,
       case when (pickup_zip <= 0 or pickup_zip > 99999) and (dropoff_zip <= 0 or dropoff_zip > 99999) then 'both'
            when pickup_zip <= 0 or pickup_zip > 99999 then 'pickup'
            else 'dropoff' end as bad_side
from taxi_trips
where (pickup_zip is not null and (pickup_zip <= 0 or pickup_zip > 99999))
   or (dropoff_zip is not null and (dropoff_zip <= 0 or dropoff_zip > 99999))
