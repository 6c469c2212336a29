"""The thirteen sheets of the marketplace's service-fee workbook, by position of their columns."""

from __future__ import annotations

from vitrina.sources.workbooks import SheetLayout

#: First cell of every header row.
HEADER_START = "ID бизнес-аккаунта"

#: Columns that every sheet begins with.
ACCOUNT = "business_id work_models shop_ids shop_names inn placement_contracts promotion_contracts"
ORDER = f"{ACCOUNT} order_no"
CAMPAIGN = f"{ACCOUNT} advertiser_id campaign_no campaign_name service shows placement"
SIZE = "weight_kg length_cm width_cm height_cm dimensions_cm"
SERVED = "service_date act_date cost"


def _layout(sheet: str, table: str, first_row: int, fields: str) -> SheetLayout:
    return SheetLayout(sheet, table, first_row, tuple(fields.split()))


FEE_SHEETS = [
    _layout("Программа лояльности и отзывы", "fee_loyalty", 2,
            f"{ORDER} sku product price paid_by_buyer quantity service review_id tariff promo_rate points discount bonus_payment {SERVED}"),
    _layout("Поставка через транзитный склад", "fee_transit", 2,
            f"{ACCOUNT} market_supply_no warehouse_supply_no several_warehouses directions pallet_or_box turbo_share tariff quantity "
            f"discount_pct discount_rub service {SERVED}"),
    _layout("Вывоз со склада, СЦ, ПВЗ", "fee_pickup", 2,
            f"{ACCOUNT} market_request_no warehouse_request_no warehouse sku product stock estimated_value quantity {SIZE} service tariff {SERVED}"),
    _layout("Организация утилизации", "fee_utilization", 2,
            f"{ACCOUNT} request_no request_date sku product quantity {SIZE} service tariff {SERVED}"),
    _layout("Подписки", "fee_subscription", 2, f"{ACCOUNT} service monthly_tariff {SERVED} comment"),
    _layout("Буст продаж, оплата за показы", "fee_boost_shows", 2, f"{CAMPAIGN} budget payment bonus_payment promo_discount {SERVED}"),
    _layout("Буст продаж, оплата за продажи", "fee_boost_sales", 2,
            f"{ORDER} sku product category price quantity service rate_pct prepayment postpayment bonus_payment promo_discount {SERVED}"),
    _layout("Полки", "fee_shelves", 2, f"{CAMPAIGN} budget_type budget payment bonus_payment promo_discount {SERVED}"),
    _layout("Баннеры", "fee_banners", 2, f"{CAMPAIGN} budget_type budget {SERVED}"),
    _layout("Пуш-уведомления", "fee_push", 2, f"{CAMPAIGN} budget_type budget {SERVED}"),
    _layout("Приём платежа", "fee_payment_receive", 5, f"{ORDER} sku product paid_by_buyer tariff unit {SERVED} record_type"),
    _layout("Перевод платежа", "fee_payment_transfer", 2, f"{ORDER} sku product paid_by_buyer price tariff {SERVED} record_type"),
    _layout("Размещение товаров на витрине", "fee_placement", 7,
            f"{ORDER} order_date sku product product_type price price_difference quantity sales_quantum quanta_in_order quantum_price "
            "weight_kg volume_l length_cm width_cm height_cm dimensions_cm payment_method quality_index service tariff_terms tariff unit "
            "least_tariff greatest_tariff cost_before_least_tariff service_date act_date cost_before_discounts call_tariff call_discount "
            "days_late late_tariff cancel_tariff least_cost greatest_cost change_ar smart_tariff change_at personal_discount "
            "loyalty_discount promo_discount cost"),
]
