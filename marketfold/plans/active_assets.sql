SELECT tickr, exchange, tradable FROM asset_list WHERE status = 'active'
