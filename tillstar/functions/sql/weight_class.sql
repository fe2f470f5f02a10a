CASE WHEN $value < 2 THEN 'Light' WHEN $value < 40 THEN 'Mid_Sized'
     WHEN $value < 140 THEN 'Heavy' ELSE 'Truck_Required' END
