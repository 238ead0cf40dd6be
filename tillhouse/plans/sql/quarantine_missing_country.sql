SELECT * FROM shop_events EXCEPT ALL SELECT * FROM located
