SELECT * FROM fund_wallets
