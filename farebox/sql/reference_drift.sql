-- Usable snapshot mappings whose cleaned city or state differs from the usable reference row.
with s as (select distinct zipcode, upper(trim(city, ' ')) as snapshot_city, coalesce(upper(trim(state, ' ')), '') as snapshot_state
           from zip_city_snapshot
           where regexp_full_match(zipcode, '[0-9]{5}')),
r as (select zipcode, upper(trim(city_name, ' ')) as reference_city, coalesce(upper(trim(state_code, ' ')), '') as reference_state
      from zip_city_reference)
select s.zipcode, s.snapshot_city, s.snapshot_state, r.reference_city, r.reference_state
from s join r on s.zipcode = r.zipcode
where s.snapshot_city is not null and s.snapshot_city not in ('', 'UNKNOWN')
  and r.reference_city is not null and r.reference_city not in ('', 'UNKNOWN')
  and (s.snapshot_city <> r.reference_city or s.snapshot_state <> r.reference_state)
