"""Jobs on the ledger of stock movements: balances, matching, audits and posting."""
