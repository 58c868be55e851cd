-- DuckDB has no Keccak-256, so the hashes of the exported ABIs' events are listed.
FROM (VALUES
    ('Transfer(address,address,uint256)',
        '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'),
    ('Approval(address,address,uint256)',
        '0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925'),
    ('OperatorSet(address,address,bool)',
        '0xceb576d9f15e4e200fdb5096d64d5dfd667e16def20c1eefd14256d8e3faa267'),
    ('BatchMoved(address,address,address,uint256[],uint256[])',
        '0xf8c4f68f10d07a6ca7f27877a763f20c7347504daff2a39ac01813444e5b144e'),
    ('Swap(address,uint256,uint256,address,uint256,uint256)',
        '0x2bce2b2b1e1d021c1d239e50be67c2d0f6bad68573c262fb919e1d232c63cffa'),
    ('Reserves(uint112,uint112)',
        '0x1a155ce35557fc6443937e9a0d2793cfaf2f8c7ae16de025cfc0d808bfe08593'),
    ('Swap(address,address,int256,int256,uint128,int24)',
        '0x905fbd06ffde004df82673f9ef5834b1d8d2ee7a2254c1f44d5457dc5684f3a8'),
    ('NameClaimed(bytes32,address,string,bool,uint64,bytes)',
        '0xba723bcebd213d4e950cdd079631245c7448e515604ab692e9d1f14ac9822848')
) AS listed (signature, topic1)
