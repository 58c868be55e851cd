-- DuckDB has no Keccak-256, so the selectors of the exported functions with inputs are listed.
FROM (VALUES
    ('balanceOf(address)', '0x70a08231'),
    ('transfer(address,uint256)', '0xa9059cbb'),
    ('transferFrom(address,address,uint256)', '0x23b872dd'),
    ('approve(address,uint256)', '0x095ea7b3'),
    ('handOver(address,uint256)', '0x948fee4d'),
    ('moveBatch(address,uint256[],uint256[])', '0x03c9fc35'),
    ('coins(uint256)', '0xc6610657'),
    ('swapAlong(uint256,address)', '0x1c0be6f5'),
    ('tickAt(uint32,uint8)', '0x3d95937e'),
    ('claim(string)', '0xf3fe12c9')
) AS listed (signature, selector)
