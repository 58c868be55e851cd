"""Table naming conventions. A chain has one schema per layer, such as ``alpha_origin``."""

from __future__ import annotations

from dataclasses import dataclass

# Inputs in this schema come from the chain itself; lineage records them as the upstream "node".
NODE = "node"
BLOCK_REPLIES = f"{NODE}.blocks"
RECEIPT_REPLIES = f"{NODE}.receipts"
VIEW_CALLS = f"{NODE}.calls"
ABI_FILES = "config.abi_files"

# Event tables are named <abi>_evt_<event>.
EVENT_INFIX = "_evt_"
TOKEN_TRANSFER = "erc20_evt_transfer"
SWAP_EVENTS = ("dex_pair_evt_swap", "dex_pool_evt_swap")


@dataclass(frozen=True)
class Chain:
    """A blockchain and the names of its eight core tables."""

    name: str

    def table(self, table: str, layer: str | None = None) -> str:
        """Return the qualified name of a table in ``layer``, or in the chain's main schema."""
        return f"{self.name}_{layer}.{table}" if layer else f"{self.name}.{table}"

    @property
    def raw_blocks(self) -> str:
        return self.table("transaction_blocks", "origin")

    @property
    def raw_receipts(self) -> str:
        return self.table("blocks_receipt", "origin")

    @property
    def blocks(self) -> str:
        return self.table("blocks")

    @property
    def transactions(self) -> str:
        return self.table("transactions")

    @property
    def logs(self) -> str:
        return self.table("logs")

    @property
    def transfer_events(self) -> str:
        return self.table(TOKEN_TRANSFER, "decoded")

    @property
    def tokens(self) -> str:
        return self.table("erc20_tokens", "contract")

    @property
    def transfers(self) -> str:
        return self.table("erc20_transfer", "token")
