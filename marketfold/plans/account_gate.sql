SELECT account_id, buying_power, cash FROM broker_accounts WHERE NOT trading_blocked
