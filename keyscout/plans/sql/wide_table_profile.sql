SELECT * FROM (${freight_profile}) WHERE table_name = 'shipments'
