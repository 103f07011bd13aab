SELECT page_id, url, status_code FROM product_pages WHERE status_code IS NULL OR status_code <> 200
