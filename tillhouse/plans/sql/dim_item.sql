SELECT item_id, name, category, brand, price_in_usd FROM shop_items
