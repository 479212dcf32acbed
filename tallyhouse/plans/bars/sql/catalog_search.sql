SELECT drink AS term, catalog_order, drink_name, glass_name, hit_rank FROM catalog_hits
