"""DataFrame operators over table images: change filters, key ledgers, key sets, replay, comparisons."""
