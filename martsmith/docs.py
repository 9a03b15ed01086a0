"""Declared descriptions of the published relations and their columns.

They are stored with every table and view the build writes (table comment and
column comments), in the language they were declared in. A column without a declared
description gets none.
"""

from __future__ import annotations

# model -> (relation description, {column: description})
MODEL_DOCS: dict[str, tuple[str, dict[str, str]]] = {
    "raw_address": (
        "サンプル用の住所生データ",
        {
            "account_id": "アカウントID",
            "country": "国",
            "zip": "郵便番号",
            "prefecture": "都道府県",
            "city": "市区町村",
            "address": "番地",
            "tel": "電話番号",
            "fax": "FAX番号",
        },
    ),
    "stg_tpch__customers": (
        "顧客マスタのクレンジング済みビュー",
        {
            "customer_key": "顧客キー（主キー）",
            "customer_name": "顧客名",
            "nation_key": "国キー。stg_tpch__nations への外部キー",
            "market_segment": "市場セグメント（例: BUILDING, AUTOMOBILE など）",
            "account_balance": "口座残高",
        },
    ),
    "stg_tpch__orders": (
        "注文のクレンジング済みビュー",
        {
            "order_key": "注文キー（主キー）",
            "customer_key": "顧客キー",
            "order_status": "注文ステータス（F: 完了, O: 未完了, P: 一部完了）",
            "total_price": "注文合計金額（税・割引込み）",
            "order_date": "注文日",
            "order_month": "注文年月（order_date を月初日に切り捨てた値）",
            "order_priority": "注文優先度（例: 1-URGENT, 2-HIGH など）",
        },
    ),
    "stg_tpch__lineitems": (
        "注文明細のクレンジング済みビュー。net_amount を計算済み",
        {
            "order_key": "注文キー",
            "line_number": "注文内の明細行番号。order_key との組み合わせで一意",
            "quantity": "数量",
            "extended_price": "明細金額（単価 × 数量、割引前）",
            "discount": "割引率（0〜1 の小数）",
            "tax": "税率（0〜1 の小数）",
            "net_amount": "純売上金額 = extended_price × (1 - discount)",
            "return_flag": "返品フラグ（R: 返品, A: 承認済み, N: 返品なし）",
            "ship_date": "出荷日",
        },
    ),
    "stg_tpch__nations": (
        "国マスタ",
        {
            "nation_key": "国キー（主キー）",
            "nation_name": "国名",
            "region_key": "地域キー。stg_tpch__regions への外部キー",
        },
    ),
    "stg_tpch__regions": (
        "地域マスタ",
        {
            "region_key": "地域キー（主キー）",
            "region_name": "地域名（例: ASIA, EUROPE など）",
        },
    ),
    "dim_customers": (
        "顧客ディメンション。国名・地域名を付与済み",
        {
            "customer_key": "顧客キー（主キー）",
            "customer_name": "顧客名",
            "market_segment": "市場セグメント（例: BUILDING, AUTOMOBILE など）",
            "account_balance": "口座残高",
            "nation_name": "国名",
            "region_name": "地域名（例: ASIA, EUROPE など）",
        },
    ),
    "fct_orders": (
        "注文ファクト。注文粒度で売上・地域を保持",
        {
            "order_key": "注文キー（主キー）",
            "customer_key": "顧客キー",
            "customer_name": "顧客名",
            "region_name": "顧客の所属地域名",
            "nation_name": "顧客の所属国名",
            "order_date": "注文日",
            "order_month": "注文年月（月初日）",
            "order_status": "注文ステータス（F: 完了, O: 未完了, P: 一部完了）",
            "line_item_count": "注文に含まれる明細行数",
            "total_quantity": "数量合計",
            "net_sales_amount": "純売上合計",
        },
    ),
    "mart_sales_by_region": (
        "地域×年月の売上サマリ。fct_orders を地域・年月で集約した最終データマート",
        {
            "region_name": "地域名",
            "order_month": "注文年月（月初日）",
            "order_count": "注文件数",
            "customer_count": "ユニーク顧客数",
            "total_quantity": "数量合計",
            "net_sales_amount": "純売上合計 = Σ(extended_price × (1 - discount))",
            "avg_order_value": "平均注文単価 = net_sales_amount ÷ order_count",
        },
    ),
    "address": (
        "address model",
        {
            "prefecture": "都道府県",
            "city": "市区町村",
            "zip": "郵便番号",
            "address": "番地",
            "tel": "電話番号",
            "fax": "FAX番号",
        },
    ),
}
